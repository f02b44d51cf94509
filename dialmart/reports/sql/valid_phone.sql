regexp_full_match(phone_number, '[0-9]{11}')
