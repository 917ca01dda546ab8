"""Transform raw readings and grid cells into fact tables, dimension tables and reporting views."""
