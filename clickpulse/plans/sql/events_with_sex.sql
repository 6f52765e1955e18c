-- with: sexed_events
SELECT * FROM sexed_events
