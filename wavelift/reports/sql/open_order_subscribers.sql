SELECT subscriber_id, bool_or(open_item) AS open_item, bool_or(open_header) AS open_header
FROM $captured_links
GROUP BY 1
HAVING bool_or(open_item OR open_header)
