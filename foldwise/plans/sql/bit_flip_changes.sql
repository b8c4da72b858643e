SELECT a.dataset_id AS dataset_from, b.dataset_id AS dataset_to, feature,
       (5 - bit_position('1'::BIT, xor(a.dataset_id::BIT, b.dataset_id::BIT)))::INT AS bit_no,
       a.feature_state AS state_from, b.feature_state AS state_to
FROM family_states a JOIN family_states b USING (feature)
WHERE a.dataset_id < b.dataset_id AND hamming(a.dataset_id, b.dataset_id) = 1 AND state_from != state_to
