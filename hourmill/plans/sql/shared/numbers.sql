[serious_dlqin2yrs::INTEGER::DOUBLE, $features]
