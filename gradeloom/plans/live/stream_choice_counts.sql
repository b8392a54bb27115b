SELECT exam_id, item_id, choice, n, is_key FROM pick
