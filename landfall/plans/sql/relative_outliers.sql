WITH records AS (
    SELECT row_id, nacionalidad, total_n AS total FROM typed_arrivals WHERE total_n >= 0
), fences AS (
    SELECT nacionalidad, quantile_disc(total, 0.25) AS q1, quantile_disc(total, 0.75) AS q3,
        q3 + 3 * (q3::BIGINT - q1) AS upper_fence
    FROM records
    GROUP BY nacionalidad
)
SELECT * FROM records JOIN fences USING (nacionalidad) WHERE total > upper_fence
