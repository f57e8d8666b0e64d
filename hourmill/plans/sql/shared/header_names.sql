['seriousdlqin2yrs', 'revolvingutilizationofunsecuredlines', 'age',
 'numberoftime30-59dayspastduenotworse', 'debtratio', 'monthlyincome',
 'numberofopencreditlinesandloans', 'numberoftimes90dayslate', 'numberrealestateloansorlines',
 'numberoftime60-89dayspastduenotworse', 'numberofdependents']
