SELECT call_id, is_object, issue_summary FROM {{decoded_replies}}
