SELECT positive, negative, neutral, mixed FROM {{overall_summary}}
