SELECT * FROM {area_retail_index}
