SELECT model, tp, fp, fn, tn, pos_precision, pos_recall, f1 FROM base_curves WHERE threshold = 0.5
