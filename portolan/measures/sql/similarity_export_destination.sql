SELECT * EXCLUDE (measure) FROM country_similarities WHERE measure = 'export_destination'
