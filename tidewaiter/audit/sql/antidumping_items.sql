-- uses: audit_report
SELECT * FROM audit_report WHERE anti_dumping = 'anti-dumping'
