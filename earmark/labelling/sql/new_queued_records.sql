SELECT *, (sentiment IS NULL)::INTEGER AS processing_failed
FROM {{new_queued_feedback}} LEFT JOIN {{extracted_insights}} USING (id)
