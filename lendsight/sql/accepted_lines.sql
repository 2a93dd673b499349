-- The checked lines that hold a valid loan.
SELECT * FROM {source} WHERE verdict = 'accepted'
