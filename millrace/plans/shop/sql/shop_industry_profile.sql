SELECT job_industry_category, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS customer_share,
       coalesce(
           list(DISTINCT job_title ORDER BY job_title)
               FILTER (job_industry_category IN ('IT', 'Financial Services') AND starts_with(job_title, 'Senior')),
           []
       ) AS senior_titles
FROM shop_customers
GROUP BY job_industry_category
