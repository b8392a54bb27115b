SELECT exam_id, item_id, item_name, answer_key FROM question WHERE is_choice
