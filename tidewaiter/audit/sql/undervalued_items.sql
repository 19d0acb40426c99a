-- uses: audit_report
SELECT * FROM audit_report WHERE risk = '有'
