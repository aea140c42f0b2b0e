-- The stored report, oldest report first.
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM report_history ORDER BY report_dt, event_dt
