-- uses: submissions_ingest
SELECT * FROM submissions_ingest
