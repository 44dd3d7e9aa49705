SELECT location, id, region_start, region_end, strand FROM {{location_hits}}
