WITH filings AS (
    SELECT row_id, min(filed_on) AS filed_on
    FROM filing_receipts
    WHERE filed_on <> DATE '1970-01-01'
    GROUP BY row_id
), delays AS (
    SELECT month_start, date_diff('month', month_start, filed_on)::INT AS delay_months,
        count(*) AS n_records, sum(total_n)::BIGINT AS visitors,
        sum(total_n) FILTER (filed_on IS NOT NULL) AS dated
    FROM typed_arrivals LEFT JOIN filings USING (row_id)
    WHERE month_start IS NOT NULL AND total_n >= 0
    GROUP BY ALL
)
SELECT * EXCLUDE (dated),
    sum(dated) OVER (PARTITION BY month_start ORDER BY delay_months NULLS FIRST)
        / nullif(sum(dated) OVER (PARTITION BY month_start), 0) * 100 AS known_pct
FROM delays
