-- with: ip_ranges_loaded
SELECT * FROM ip_ranges_loaded
