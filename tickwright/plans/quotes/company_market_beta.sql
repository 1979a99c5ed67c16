WITH fits AS (
    SELECT company, count(*) AS day_count, min(market) < max(market) AS market_varies,
           min(change) < max(change) AS varies, min(change) AS constant,
           regr_slope(change, market) AS slope, regr_intercept(change, market) AS intercept, corr(change, market) AS r
    FROM (SELECT *, avg(change) OVER (PARTITION BY quote_date) AS market FROM daily_changes)
    GROUP BY company
    HAVING day_count >= 20
)
SELECT company, day_count,
       CASE WHEN market_varies THEN if(varies, slope, 0) END AS beta,
       CASE WHEN market_varies THEN if(varies, intercept, constant) END AS alpha,
       CASE WHEN market_varies AND varies THEN r * r END AS r_squared
FROM fits
