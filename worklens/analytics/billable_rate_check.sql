WITH billed AS (
    SELECT user_id, user_rate AS standard_rate, billable_rate, minutes,
           count(billable_rate) OVER (PARTITION BY user_id, billable_rate) AS uses
    FROM timelogs LEFT JOIN people USING (user_id) WHERE is_billable AND minutes > 0
)
SELECT user_id, standard_rate, count(*) AS entries, count(*) - count(billable_rate) AS unrated_entries,
       first(billable_rate ORDER BY uses DESC, billable_rate) AS usual_rate,
       sum(billable_rate * minutes) / sum(minutes) FILTER (billable_rate IS NOT NULL) AS effective_rate,
       CASE WHEN standard_rate > 0 THEN effective_rate / standard_rate END AS realization,
       count(*) FILTER (standard_rate > 0 AND billable_rate::DECIMAL(24, 6) >= 50 * standard_rate::DECIMAL(24, 6))
           AS cent_like_entries
FROM billed GROUP BY 1, 2
