SELECT phone_number FROM cdr_raw WHERE length(phone_number) = 14
