"""Models trained on the loaded table: default risk, income imputation and segmentation."""
