-- A run of letters, decimal digits and apostrophes.
'[\p{L}\p{Nd}'']+'
