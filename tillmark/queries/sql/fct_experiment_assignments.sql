-- uses: stg_experiment_assignments
SELECT * FROM stg_experiment_assignments
