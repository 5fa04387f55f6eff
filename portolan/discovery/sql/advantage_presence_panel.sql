SELECT country AS origin, cmd, first_yr, flags FROM presence_flags WHERE kind = 'advantage'
