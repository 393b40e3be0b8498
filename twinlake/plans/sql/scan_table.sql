-- Every row and column of claims, unchanged.
SELECT * FROM claims
