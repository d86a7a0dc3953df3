['CapacityGe100MW', 'CapacityLt100MW', 'OffshoreWindCapacity', 'OnshoreWindCapacity',
 'SolarPowerCapacity', 'NumberGenerationUnitsGe100MW', 'NumberGenerationUnitsLt100MW',
 'NumberOffshoreWindGenerators', 'NumberOnshoreWindGenerators', 'NumberSolarPanels']
