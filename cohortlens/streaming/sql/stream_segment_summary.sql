FROM ({{segment_summary}})
