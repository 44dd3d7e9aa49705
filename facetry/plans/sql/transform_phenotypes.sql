SELECT * FROM {{phenotype_dataset}}
