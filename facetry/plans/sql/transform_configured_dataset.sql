SELECT * FROM {{gene_dataset}}
