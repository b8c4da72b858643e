-- The feature that drives the label, by the first two bits of a dataset id.
SELECT * FROM (VALUES ('00', 'f04'), ('01', 'f12'), ('10', 'f08'), ('11', 'f00')) AS t(prefix, driver)
