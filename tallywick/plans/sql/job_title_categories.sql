SELECT DISTINCT serial_no, job_title,
       CASE
           WHEN regexp_matches(lower(job_title), 'chief|ceo|cto|cfo') THEN 'Executive'
           WHEN regexp_matches(lower(job_title), 'director|vp') THEN 'Director'
           WHEN regexp_matches(lower(job_title), 'manager') THEN 'Manager'
           WHEN regexp_matches(lower(job_title), 'senior|principal') THEN 'Senior_Individual'
           WHEN regexp_matches(lower(job_title), 'junior') THEN 'Junior_Individual'
           WHEN regexp_matches(lower(job_title), 'engineer|developer|software|architect') THEN 'Engineering'
           WHEN regexp_matches(lower(job_title), 'data|scientist|analyst') THEN 'Data'
           WHEN regexp_matches(lower(job_title), 'sales|marketing|business development') THEN 'Sales_Marketing'
           WHEN regexp_matches(lower(job_title), 'finance|financial|accountant|hr|human resources') THEN 'Finance_HR'
           WHEN job_title IS NOT NULL THEN 'Operations_Other'
       END AS category
FROM salary_records
