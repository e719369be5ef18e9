SELECT * EXCLUDE (file_name, line_no, file_is_sound) FROM restaurant_lines WHERE file_is_sound
