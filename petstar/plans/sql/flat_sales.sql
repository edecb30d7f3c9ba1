-- Staged rows with the job's casts.
SELECT * FROM flat
