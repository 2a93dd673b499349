-- The loans whose outcome is known.
SELECT * FROM {source} JOIN loan_outcomes USING (loan_id) WHERE defaulted IN (0, 1)
