SELECT * FROM feedback WHERE processing_failed = 0
