SELECT * FROM {{genotype_dataset}}
