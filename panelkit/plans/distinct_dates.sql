SELECT DISTINCT date FROM typed_panel WHERE date IS NOT NULL ORDER BY date
