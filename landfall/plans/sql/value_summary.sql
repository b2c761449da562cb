SELECT count(rate) AS n_values, count(*) - count(rate) AS n_skipped, avg(rate) AS mean,
    stddev_samp(rate) AS stddev, min(rate) AS min_value, quantile_disc(rate, 0.25) AS p25,
    quantile_disc(rate, 0.5) AS p50, quantile_disc(rate, 0.75) AS p75, max(rate) AS max_value
FROM (SELECT CASE WHEN isfinite(valor) THEN valor END AS rate FROM rate_periods)
