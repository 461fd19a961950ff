-- uses: all_findings
SELECT * EXCLUDE (suppressed) FROM all_findings WHERE NOT suppressed
