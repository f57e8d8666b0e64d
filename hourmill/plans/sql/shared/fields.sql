serious_dlqin2yrs, $features
