"""Jobs and reports for the pollutant release register and its reporting facilities."""
