"""Jobs bound to named tables: each is a function (spark, folder) returning a DataFrame."""
