SELECT * FROM train_folds
