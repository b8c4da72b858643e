"""Cross-validated training that shares data scans across all folds and hyperparameter settings of a job."""
