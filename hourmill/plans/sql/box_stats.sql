SELECT * FROM ($field_boxes) WHERE field_name <> 'serious_dlqin2yrs'
