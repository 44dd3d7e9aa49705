SELECT antibiotic_ontology,
       count(*) FILTER (resistant AND detected) AS resistant_detected,
       count(*) FILTER (resistant AND NOT detected) AS resistant_undetected,
       count(*) FILTER (NOT resistant AND detected) AS susceptible_detected,
       count(*) FILTER (NOT resistant AND NOT detected) AS susceptible_undetected,
       resistant_detected / nullif(count(*) FILTER (resistant), 0) AS sensitivity,
       susceptible_undetected / nullif(count(*) FILTER (NOT resistant), 0) AS specificity
FROM {{cases}} GROUP BY antibiotic_ontology
