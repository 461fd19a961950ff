-- uses: open_findings
WITH dated AS (
    SELECT report_name, date_trunc('month', edit_date)::DATE AS edit_month, count(*) AS found
    FROM open_findings WHERE edit_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT report_name,
           unnest(generate_series(min(edit_month), max(edit_month), INTERVAL 1 MONTH))::DATE
               AS edit_month
    FROM dated GROUP BY report_name
)
SELECT report_name, edit_month, coalesce(found, 0) AS findings,
       (sum(findings) OVER (months ROWS 11 PRECEDING))::BIGINT AS last_12_months,
       (sum(findings) OVER months)::BIGINT AS running_total
FROM calendar LEFT JOIN dated USING (report_name, edit_month)
WINDOW months AS (PARTITION BY report_name ORDER BY edit_month)
