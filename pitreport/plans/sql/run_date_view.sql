SELECT id_, ref_date FROM run_parameters
