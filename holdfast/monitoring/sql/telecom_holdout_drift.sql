-- uses: feature_shifts
SELECT * EXCLUDE baseline FROM feature_shifts WHERE baseline = 'train'
