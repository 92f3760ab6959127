-- The frequency table after the whole stream.
SELECT * FROM headway_observed
