SELECT * FROM base_fold_f1
