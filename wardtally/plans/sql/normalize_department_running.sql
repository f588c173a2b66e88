SELECT department_referral, count(*) AS arrivals, department FROM archived GROUP BY ALL
