[hour_key
 FOR hour_key IN [regexp_replace(
   regexp_extract(file_path, '^yyyy=[0-9]{4}/mm=[0-9]{2}/dd=[0-9]{2}/hh=[0-9]{2}/'),
   '[^0-9]', '', 'g')]
 IF $is_real_hour][1]
