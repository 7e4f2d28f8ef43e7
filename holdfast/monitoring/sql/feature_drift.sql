-- uses: feature_shifts
SELECT * EXCLUDE (baseline, baseline_std) FROM feature_shifts WHERE baseline = 'demo'
