SELECT department_referral, count(*) AS arrivals, window_department AS department
FROM archived
GROUP BY ALL
