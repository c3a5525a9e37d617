SELECT subscriber_id,
       if([service_rows, attr_rows, point_rows, error_rows] = [1, 6, 1, 0] AND NOT count_mismatch,
          'ready', 'defective') AS state
FROM $migrate_wave
WHERE selected
