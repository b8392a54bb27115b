SELECT exam_id, form, test_name, max_points::DOUBLE AS max_points, n_forms FROM main_form
