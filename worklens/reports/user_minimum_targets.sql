SELECT p.user_id, p.email, p.first_name, p.last_name, p.user_type, p.user_rate, p.user_cost,
       m.min_bill AS wkly_min_bill, m.min_bill / 5 AS daily_min_bill,
       m.min_value AS wkly_min_value, m.min_value / 5 AS daily_min_value, m.pto_day, m.as_of
FROM user_minimums m JOIN people p USING (user_id)
WHERE p.is_deleted IS NOT TRUE
