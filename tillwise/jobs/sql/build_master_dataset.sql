-- Storing the master table changes nothing in it.
-- uses: master_dataset
SELECT * FROM master_dataset
