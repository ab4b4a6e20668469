"""The staged job: three separate runs that exchange data through intermediate CSV tables."""
