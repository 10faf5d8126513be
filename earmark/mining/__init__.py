"""Text mining on customer feedback: issues, keywords, search, threads and similarity matching."""
