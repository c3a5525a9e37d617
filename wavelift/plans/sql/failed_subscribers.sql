SELECT subscriber_id FROM $error_report UNION SELECT subscriber_id FROM $reconcile_detail
