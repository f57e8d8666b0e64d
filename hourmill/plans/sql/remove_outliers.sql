$without_outliers
