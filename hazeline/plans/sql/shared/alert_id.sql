md5(concat_ws(':', 'alert', strlen(reading_id), strlen(user_id), reading_id, user_id))
